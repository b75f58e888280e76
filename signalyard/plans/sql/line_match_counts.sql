-- Lines containing each substring.
SELECT 'a' AS substring, count(*) FILTER (WHERE contains(line, 'a')) AS n FROM doc_lines
UNION ALL
SELECT 'b' AS substring, count(*) FILTER (WHERE contains(line, 'b')) AS n FROM doc_lines
