SELECT book, file_name, line_no,
       CAST(row_number() OVER (PARTITION BY book ORDER BY file_name, line_no) AS BIGINT) AS line_ord, line
FROM book_lines WHERE ends_with(file_name, '.txt')
