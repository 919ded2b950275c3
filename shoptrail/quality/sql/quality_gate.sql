WITH {{quality/gated_events}}
SELECT * FROM passed
