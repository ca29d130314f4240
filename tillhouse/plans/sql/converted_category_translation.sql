SELECT regexp_replace(trim(COLUMNS(*), ' '), '[[:space:]]+', ' ', 'g')
FROM raw_category_translation
