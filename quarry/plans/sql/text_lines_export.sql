-- The exported files read back: every line of every file at its line number.
SELECT file_name, line_no, line FROM text_lines
