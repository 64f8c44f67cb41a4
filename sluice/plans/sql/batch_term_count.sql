-- Total term occurrences over all non-blank lines.
WITH dict AS (
    SELECT DISTINCT lower(trim(term)) AS t, kind FROM dictionary_terms
    WHERE lower(trim(term)) <> ''
),
pattern AS (
    SELECT '(?:' || string_agg('\Q' || t || '\E', '|' ORDER BY length(t) DESC, t)
           || ')|[a-z0-9]+|\p{Han}' AS p
    FROM dict WHERE kind = 'word'
),
segmented AS (
    SELECT line_id, regexp_extract_all(lower(text), (SELECT p FROM pattern)) AS found
    FROM text_lines WHERE regexp_matches(coalesce(text, ''), '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
),
raw AS (
    SELECT line_id, unnest(range(1, len(found) + 1)) AS raw_pos, unnest(found) AS term
    FROM segmented
),
occurrences AS (
    SELECT line_id, CAST(row_number() OVER (PARTITION BY line_id ORDER BY raw_pos) AS INTEGER)
               AS pos, term
    FROM raw
    WHERE term NOT IN (SELECT t FROM dict WHERE kind = 'stop')
)
SELECT count(*) AS total FROM occurrences
