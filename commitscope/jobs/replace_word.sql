SELECT book, file_name, line_no,
       regexp_replace(line, '(^|[\s,."\\])i($|[\s,."\\])', '\1I\2', 'g') AS line
FROM book_lines WHERE ends_with(file_name, '.txt')
