-- Times are added as whole microseconds, so a mean that lies on a tie is seen to.
SELECT name, role, round_even(sum((laptime * 1e6)::BIGINT) / (1000 * count(*)), 0) / 1000 AS top25_mean
FROM $fastest_laps_top25
GROUP BY ALL
