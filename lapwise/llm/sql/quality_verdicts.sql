WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER text || ' ' || lead(word, 2) OVER text AS phrase
    FROM words
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated)
    GROUP BY doc_id
), stop_words AS (
    -- The commonest function words of English, German, French and Spanish.
    SELECT unnest(regexp_extract_all('
        a and are as at be by for from have in is it not of on or that the this to was with
        als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
        au avec dans de du en est et la le les par pas pour que qui sur un une
        al con del el es las lo los no para por se su una y', '\S+')) AS word
), stops AS (
    SELECT doc_id, count(*) AS n
    FROM words
    WHERE word IN (SELECT unnest([word, upper(word[1]) || word[2:]]) FROM stop_words)
    GROUP BY doc_id
), counts AS (
    SELECT doc_id,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) AS n_lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        len(list_filter(lines, lambda line: regexp_matches(line, '^ *[-*•‣◦]'))) AS n_bullet_lines,
        len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)$'))) AS n_ellipsis_lines,
        coalesce(repeats.n, 0) AS n_repeat_words,
        coalesce(stops.n, 0) AS n_stop_words
    FROM parts LEFT JOIN repeats USING (doc_id) LEFT JOIN stops USING (doc_id)
), judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 50 THEN 'too_short' END,
        CASE WHEN 100 * n_repeat_words > 50 * n_words THEN 'repeated_phrases' END,
        CASE WHEN word_chars NOT BETWEEN 3 * n_words AND 10 * n_words THEN 'word_length' END,
        CASE WHEN 100 * n_symbols > 10 * n_words THEN 'symbols' END,
        CASE WHEN 100 * n_stop_words < 3 * n_words THEN 'stop_words' END,
        CASE WHEN 100 * n_dup_lines > 50 * n_lines THEN 'repeated_lines' END,
        CASE WHEN 100 * n_bullet_lines > 90 * n_lines THEN 'bullet_lines' END,
        CASE WHEN 100 * n_ellipsis_lines > 30 * n_lines THEN 'ellipsis_lines' END
    ) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, failed_rules = '' AS kept, failed_rules
FROM judged
