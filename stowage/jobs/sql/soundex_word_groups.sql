WITH coded AS (
    SELECT
        lower(word) AS spelling,
        word_count,
        -- Vowels become 0 and part equal digits; H and W become - and do not.
        translate(spelling, 'abcdefghijklmnopqrstuvwxyz', '0123012-02245501262301-202') AS digits,
        digits[1] || replace(digits[2:], '-', '') AS parted,
        [parted[i] FOR i IN range(2, length(parted) + 1) IF parted[i] NOT IN ('0', parted[i - 1])]
            AS sounds
    FROM corpus_words
    WHERE regexp_full_match(word, '[A-Za-z]+')
)
SELECT
    upper(spelling[1]) || rpad(coalesce(array_to_string(sounds, ''), ''), 3, '0') AS sound_code,
    count(DISTINCT spelling) AS spellings,
    min(spelling) AS first_spelling,
    sum(word_count)::BIGINT AS total_count
FROM coded
GROUP BY ALL
