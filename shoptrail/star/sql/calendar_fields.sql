-- Shared step. Columns: the key and calendar fields of `event_hour`.
strftime(event_hour, '%Y%m%d%H')::BIGINT AS date_key, event_hour,
year(event_hour)::SMALLINT AS year, month(event_hour)::SMALLINT AS month,
day(event_hour)::SMALLINT AS day, hour(event_hour)::SMALLINT AS hour
