-- Exported lines with a character above U+0020.
SELECT file_name, line_no, value FROM delimited_lines WHERE regexp_matches(value, '[^\x00-\x20]')
