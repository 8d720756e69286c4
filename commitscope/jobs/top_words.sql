WITH w AS (SELECT unnest(regexp_split_to_array(regexp_replace(lower(line), '[!-/:-@\[-`{-~]', '', 'g'), '[ \t]')) AS word
           FROM book_lines WHERE ends_with(file_name, '.txt'))
SELECT count(*) AS count, word FROM w WHERE word <> '' GROUP BY word ORDER BY count DESC, word DESC LIMIT 10
