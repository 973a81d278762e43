"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

import string

from shoplens.llm.quality import STOP_WORDS

_TEXTS = "SELECT row_number() OVER () AS doc_row, doc_id, coalesce(text, '') AS text FROM documents"

REMOVE_COMMON_LINES = rf"""
WITH lines AS (
    SELECT doc_row, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
    FROM (SELECT doc_row, doc_id, string_split(text, chr(10)) AS lines FROM ({_TEXTS}))
), keyed AS MATERIALIZED (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
                        '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS key
    FROM lines
), common AS (
    SELECT key FROM (SELECT DISTINCT key, doc_id FROM keyed WHERE key <> '') GROUP BY key HAVING count(*) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(common.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_number) FILTER (common.key IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN common ON keyed.key = common.key
GROUP BY doc_row, doc_id
"""

_STOP_WORD_PATTERN = "|".join(
    f"{word}|{word.capitalize()}|{word.upper()}" for word in sorted(STOP_WORDS)
)

QUALITY_FILTER_RESULTS = rf"""
WITH parts AS MATERIALIZED (
    SELECT *, regexp_extract_all(text, '[^ \t-\r]+') AS words,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^ \t-\r]')] AS lines
    FROM ({_TEXTS})
), windows AS (
    SELECT doc_row, start, string_agg(word, ' ') OVER ahead AS run
    FROM (SELECT doc_row, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM parts)
    WINDOW ahead AS (PARTITION BY doc_row ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
), repeats AS (
    SELECT doc_row, count(DISTINCT place) AS n_repeat_words
    FROM (
        SELECT doc_row, unnest(range(start, start + 8)) AS place
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_row, run) > 1)
    )
    GROUP BY doc_row
), counts AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[ \t-\r]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
           len(regexp_extract_all(text, '\p{{Lu}}')) AS n_capitals,
           len([1 FOR word IN words IF NOT regexp_matches(word, '\pL')]) AS n_letterless_words,
           len([1 FOR word IN words IF regexp_full_match(word, '{_STOP_WORD_PATTERN}')]) AS n_stop_words,
           len([1 FOR line IN lines IF regexp_matches(line, '^[ \t-\r]*[-*•‣◦][ \t-\r]')]) AS n_bullet_lines,
           len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \t-\r]*$')]) AS n_ellipsis_lines,
           greatest(len(words), 1) AS all_words, greatest(len(lines), 1) AS all_lines
    FROM parts LEFT JOIN repeats USING (doc_row)
), judged AS (
    SELECT *, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed, concat_ws(',',
        CASE WHEN n_words < 20 THEN 'n_words' END,
        CASE WHEN word_chars / all_words NOT BETWEEN 3 AND 10 THEN 'mean_word_length' END,
        CASE WHEN n_symbols / all_words > 0.1 THEN 'symbol_ratio' END,
        CASE WHEN n_capitals / greatest(word_chars, 1) > 0.3 THEN 'capital_ratio' END,
        CASE WHEN n_letterless_words / all_words > 0.3 THEN 'letterless_word_ratio' END,
        CASE WHEN n_words >= 50 AND n_stop_words / all_words < 0.03 THEN 'stop_word_ratio' END,
        CASE WHEN n_repeat_words / all_words > 0.3 THEN 'repeat_word_ratio' END,
        CASE WHEN n_dup_lines / all_lines > 0.4 THEN 'dup_line_ratio' END,
        CASE WHEN n_bullet_lines / all_lines > 0.9 THEN 'bullet_line_ratio' END,
        CASE WHEN n_ellipsis_lines / all_lines > 0.3 THEN 'ellipsis_line_ratio' END) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND failed_rules = '' AS kept, failed_rules
FROM judged
"""

# Reads from a table named ``turns``. Escaping adds one character for each substring that looks like a control token.
CHAT_DIGESTS = r"""
SELECT conv_id, count(*) AS n_turns,
       sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY place)) AS turns_sha256,
       sum(length(trained))::BIGINT AS loss_chars, sha256(string_agg(trained, '' ORDER BY place)) AS loss_sha256,
       sum(length(regexp_replace(text, '<\\*\|', '\0.', 'g')) + length(CASE
           WHEN continues THEN '<|im_break|>'
           ELSE '<|im_start|>' || replace(regexp_replace(role, '<\\*\|', '\0.', 'g'), chr(10), '<|newline|>')
                || chr(10) || '<|im_end|>' || chr(10)
       END))::BIGINT AS formatted_chars
FROM (
    SELECT *, if(role = 'assistant', text, '') AS trained, row_number() OVER said AS place,
           role = lag(role) OVER said AS continues
    FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM turns)
    WINDOW said AS (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role, text)
)
GROUP BY conv_id
"""

REMOVE_REPEATED_SUBSTRINGS = f"""
WITH texts AS MATERIALIZED ({_TEXTS}), bytes AS (
    SELECT doc_row, doc_id, unnest(digits) AS byte, generate_subscripts(digits, 1) AS place
    FROM (SELECT doc_row, doc_id, regexp_extract_all(hex(encode(text)), '..') AS digits FROM texts)
), windows AS (
    SELECT *, string_agg(byte, '') OVER ahead AS run
    FROM bytes
    WINDOW ahead AS (PARTITION BY doc_row ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), starts AS (
    SELECT doc_row, place, byte, (strlen(run) = 100 AND min(doc_id) OVER (PARTITION BY run) < doc_id) IS TRUE AS repeats
    FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (in_order ROWS 49 PRECEDING) AS removed,
           bool_or(repeats) OVER (in_order ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS follows_removed
    FROM starts
    WINDOW in_order AS (PARTITION BY doc_row ORDER BY place)
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (removed AND follows_removed IS NOT TRUE) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_row)
GROUP BY doc_row, doc_id
"""

REMOVE_REPEATED_WINDOWS = rf"""
WITH texts AS MATERIALIZED ({_TEXTS}), words AS MATERIALIZED (
    SELECT doc_row, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM (SELECT doc_row, doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM texts)
), windows AS (
    SELECT doc_row, doc_id, place, string_agg(word, ' ') OVER ahead AS wording
    FROM words
    WINDOW ahead AS (PARTITION BY doc_row ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY place + 19 <= n_words
), later AS (
    SELECT doc_row, place, true AS is_later
    FROM windows
    QUALIFY rank() OVER (PARTITION BY wording ORDER BY doc_id NULLS LAST) > 1
        OR rank() OVER (PARTITION BY wording, doc_row ORDER BY place) > 1
), judged AS (
    SELECT doc_row, place, word,
        count(is_later) OVER (PARTITION BY doc_row ORDER BY place ROWS 19 PRECEDING) > 0 AS goes
    FROM words LEFT JOIN later USING (doc_row, place)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_row)
GROUP BY doc_row, doc_id
"""

COLLOCATIONS = rf"""
WITH pieces AS MATERIALIZED (
    SELECT row_number() OVER () AS piece_row, lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}'), '[.,;:!?\x0A-\x0D]'
        )) AS piece
        FROM documents
    )
), words AS MATERIALIZED (
    SELECT piece_row, lang, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM pieces
), counts AS MATERIALIZED (
    SELECT lang, array_to_string(ahead[1:size], ' ') AS phrase, ahead[1:size] AS words, count(*) AS f
    FROM (
        SELECT lang, [word, lead(word, 1) OVER piece, lead(word, 2) OVER piece, lead(word, 3) OVER piece] AS ahead
        FROM words
        WINDOW piece AS (PARTITION BY piece_row ORDER BY place)
    ), range(1, 5) AS sizes(size)
    WHERE ahead[size] IS NOT NULL
    GROUP BY ALL
    HAVING f >= 30
), fragments AS (
    SELECT lang, array_to_string(words[head:head + size - 1], ' ') AS phrase, max(f) AS surrounding
    FROM counts, range(1, 4) AS heads(head), range(2, 4) AS sizes(size)
    WHERE size < len(words) AND head + size - 1 <= len(words)
    GROUP BY ALL
), cuts AS (
    SELECT lang, phrase, f AS a, cut,
        array_to_string(words[:cut], ' ') AS left_part, array_to_string(words[cut + 1:], ' ') AS right_part
    FROM counts LEFT JOIN fragments USING (lang, phrase), range(1, 4) AS places(cut)
    WHERE cut < len(words) AND 100 * coalesce(surrounding, 0) < 80 * f
), scored AS (
    SELECT cuts.lang, cuts.phrase, a, lefts.f AS l, rights.f AS r, (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM cuts
    JOIN counts AS lefts ON lefts.lang = cuts.lang AND lefts.phrase = left_part
    JOIN counts AS rights ON rights.lang = cuts.lang AND rights.phrase = right_part
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, count(*) AS n FROM words GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""

# Must follow a WITH clause that defines a ``labelled`` CTE with the same columns as ``embeddings``.
HARD_NEGATIVES_BODY = """
vectors AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM labelled
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS MATERIALIZED (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS same_label,
        list_inner_product(anchor.vector, other.vector)::BIGINT AS score
    FROM vectors AS anchor JOIN vectors AS other ON anchor.vec_id % 100 = 0 AND anchor.vec_id != other.vec_id
), positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score
    FROM scores
    WHERE same_label
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positive_id,
    (row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scores USING (anchor_id)
WHERE NOT same_label AND 100 * score BETWEEN 80 * positive_score AND 100 * positive_score
QUALIFY rank <= 5
"""

HARD_NEGATIVES = f"WITH labelled AS (FROM embeddings), {HARD_NEGATIVES_BODY}"
