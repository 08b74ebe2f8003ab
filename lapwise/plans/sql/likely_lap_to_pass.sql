SELECT name, event, subgroup AS position_change, bin, bin_start, bin_end, n
FROM $automatic_histograms
WHERE chart = 'pass_lap'
