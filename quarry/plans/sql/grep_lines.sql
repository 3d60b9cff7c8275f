-- Text lines containing 'the', case-sensitively.
SELECT line_id, file_name, line FROM text_lines WHERE contains(line, 'the')
