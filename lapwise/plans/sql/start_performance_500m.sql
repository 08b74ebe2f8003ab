SELECT name, subgroup AS start_pos, bin, bin_start, bin_end, n
FROM $automatic_histograms
WHERE chart = 'start_lane' AND event = '500m'
