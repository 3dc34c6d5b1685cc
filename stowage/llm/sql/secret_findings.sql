-- How many secrets of each fixed pattern a document has.
SELECT doc_id,
       len([found FOR found IN regexp_extract_all(
               text, '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2)
            IF length(found) >= 6]) AS n_assign,
       len([found FOR found IN regexp_extract_all(text, 'AKIA[A-Z0-9]+') IF length(found) >= 20]) AS n_access,
       len([found FOR found IN regexp_extract_all(text, '[0-9a-f]+') IF length(found) >= 24]) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
