SELECT name, bin, bin_start, bin_end, n FROM $automatic_histograms WHERE chart = 'start_time' AND event = '500m'
