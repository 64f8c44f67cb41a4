-- Text lines with at least one non-whitespace character.
SELECT line_id, server_time, text FROM text_lines WHERE regexp_matches(coalesce(text, ''), '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
