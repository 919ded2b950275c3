WITH {{star/priced_rows}}
SELECT row_number() OVER (ORDER BY row_seq) AS event_id, {{star/fact_fields}}
FROM priced
