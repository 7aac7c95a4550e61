SELECT
    make_timestamp(epoch_us(revised_at))::DATE AS day,
    coalesce(block_2020[:2], '??') AS state_code,
    count(*) AS revisions,
    count(*) FILTER (withdrawn) AS withdrawals,
    count(*) FILTER (epoch_us(received_at) - epoch_us(revised_at) > 86400e6) AS late,
    floor(max(epoch_us(received_at) - epoch_us(revised_at)) / 1e6)::BIGINT AS max_delay_seconds
FROM distinct_revisions
GROUP BY ALL
