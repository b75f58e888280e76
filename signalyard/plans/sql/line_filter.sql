-- Dump lines containing 'row'.
SELECT line_no, line FROM post_lines WHERE contains(line, 'row')
