SELECT
    image_id,
    regexp_extract(original_url, '^https?://([^/]*)', 1) AS host,
    regexp_replace(title, '[0-9]+', '#', 'g') AS masked_title,
    format('{:,}', original_size) AS size_text,
    image_id || ': ' || size_text || ' bytes' AS caption,
    base64(encode(title)) AS title_base64,
    title AS title_decoded
FROM images
