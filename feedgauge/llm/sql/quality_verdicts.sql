WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(whole, chr(10)), lambda x: regexp_matches(x, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), repeated AS (
    SELECT doc_id, place
    FROM (
        SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
            unnest(list_transform(range(1, len(words) - 1), lambda n: words[n:n + 2])) AS phrase
        FROM parts
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_covered
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated)
    GROUP BY doc_id
), counts AS (
    SELECT *, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_covered, 0) AS n_repeat_words,
        len(list_filter(words, lambda x: x IN (
            'the', 'of', 'and', 'to', 'a', 'in', 'is', 'that', 'it', 'for', 'was', 'with', 'be', 'are',
            'le', 'la', 'les', 'de', 'des', 'du', 'et', 'un', 'une', 'est', 'dans', 'pour', 'qui',
            'der', 'die', 'das', 'und', 'den', 'von', 'zu', 'mit', 'ist', 'nicht', 'ein', 'auf',
            'el', 'los', 'las', 'y', 'en', 'que', 'del', 'por', 'con', 'una', 'para'
        ))) AS n_stop_words,
        nullif(len(words), 0) AS per_word, nullif(len(lines), 0) AS per_line
    FROM parts LEFT JOIN covered USING (doc_id)
), judged AS (
    SELECT *, concat_ws(',',
        if(n_words < 50, 'too_short', NULL),
        if(n_repeat_words / per_word > 0.5, 'repeated_phrases', NULL),
        if(word_chars / per_word NOT BETWEEN 3 AND 12, 'word_length', NULL),
        if(n_symbols / per_word > 0.1, 'symbols', NULL),
        if(len(list_filter(words, lambda x: regexp_matches(x, '\pL'))) / per_word < 0.7, 'few_letters', NULL),
        if(len(regexp_extract_all(whole, '\p{Lu}')) / nullif(word_chars, 0) > 0.4, 'shouting', NULL),
        if(n_stop_words / per_word < 0.03, 'few_stop_words', NULL),
        if(n_dup_lines / per_line > 0.4, 'repeated_lines', NULL),
        if(len(list_filter(lines, lambda x: regexp_matches(x, '^\s*[-*•‣◦]'))) / per_line > 0.9, 'bullet_lines', NULL),
        if(len(list_filter(lines, lambda x: regexp_matches(x, '(\.\.\.|…)\s*$'))) / per_line > 0.3, 'cut_off_lines', NULL)
    ) AS broken_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    broken_rules = '' AS kept, broken_rules
FROM judged
