SELECT unnest(['static', 'dynamic_unpartitioned']) AS scenario, * FROM trip_reloads
