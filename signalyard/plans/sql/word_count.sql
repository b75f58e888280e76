-- Words between single spaces, empty pieces dropped, with their occurrences.
SELECT word, count(*) AS n
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM doc_lines)
WHERE word <> ''
GROUP BY word
