{{plans/daily_rollup_export}}
