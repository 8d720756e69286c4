WITH b AS (SELECT book, string_agg(line, '' ORDER BY file_name, line_no) AS t FROM book_lines
           WHERE ends_with(file_name, '.txt') GROUP BY book),
p AS (SELECT book, t, string_split(t, '.') AS parts FROM b),
q AS (SELECT book, CASE WHEN ends_with(t, '.') THEN parts[1:len(parts) - 1] ELSE parts END AS parts FROM p)
SELECT book, CAST(i AS INTEGER) AS sentence_no, trim(parts[i], ' ' || chr(9)) AS sentence
FROM q, range(1, least(len(parts), 7) + 1) r(i)
