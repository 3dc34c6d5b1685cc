SELECT
    int_req,
    cal_date + 30 AS days_later,
    cal_date - 7 AS days_earlier,
    year(cal_date)::INTEGER AS year_no,
    quarter(cal_date)::INTEGER AS quarter_no,
    month(cal_date)::INTEGER AS month_no,
    date_trunc('month', cal_date)::DATE AS month_start,
    date_trunc('year', cal_date)::DATE AS year_start,
    timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS ts_hour,
    date_trunc('day', dt)::TIMESTAMP AS dt_day,
    strftime(dt, '%Y-%m-%dT%H:%M:%S.%f') AS dt_text,
    strftime(make_timestamp(CASE WHEN tm >= 0 AND tm < 86400000000 THEN tm END), '%H:%M:%S.%f')
        AS time_text
FROM all_types
