WITH {{quality/gated_events}}
SELECT {{quality/report_columns}}
FROM flagged
