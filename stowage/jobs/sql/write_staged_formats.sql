SELECT unnest(['parquet', 'orc']) AS staging_format, person_id, person_name, friends FROM persons
