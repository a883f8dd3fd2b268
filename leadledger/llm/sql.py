"""DuckDB reference SQL for selected corpus queries, run against a ``documents`` view with unique ids.

These statements expand every word window into a row, so they are independent of the algorithms they validate.
"""

from leadledger.llm.quality import STOP_WORDS

_WORDS_SQL = r"""
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
"""

REPEATED_PASSAGES = f"""
WITH split AS ({_WORDS_SQL}),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
),
repeats AS (SELECT * FROM windows QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM placed ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

QUALITY_VERDICTS = rf"""
WITH split AS ({_WORDS_SQL}),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER ahead = 8
),
repeats AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS repeated
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS place FROM repeats)
    GROUP BY doc_id
),
counted AS (
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(text, '\p{{Lu}}')) AS capitals,
           len([word FOR word IN words IF lower(word) IN {tuple(sorted(STOP_WORDS))}]) AS stop_words,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           len([line FOR line IN lines IF regexp_matches(line, '^[\s\v]*[-*•‣◦][\s\v]')]) AS bullets,
           len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')]) AS ellipses,
           coalesce(repeated, 0) AS n_repeat_words
    FROM split LEFT JOIN covered USING (doc_id)
),
judged AS (
    SELECT *, [rule FOR rule IN [
        if(n_words < 20, 'words', NULL),
        if(100 * n_repeat_words > 30 * n_words, 'repeated_word_share', NULL),
        if(n_words = 0 OR word_chars NOT BETWEEN 3 * n_words AND 12 * n_words, 'mean_word_length', NULL),
        if(10 * n_symbols > n_words, 'symbols_per_word', NULL),
        if(10 * capitals > 3 * word_chars, 'capital_share', NULL),
        if(n_words >= 50 AND 100 * stop_words < 3 * n_words, 'stop_word_share', NULL),
        if(2 * n_dup_lines > len(lines), 'duplicate_line_share', NULL),
        if(10 * bullets > 9 * len(lines), 'bullet_line_share', NULL),
        if(n_words >= 50 AND 2 * ellipses > len(lines), 'ellipsis_line_share', NULL)
    ] IF rule IS NOT NULL] AS failed_rules
    FROM counted
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed, len(failed_rules) = 0 AS kept, failed_rules
FROM judged
"""
