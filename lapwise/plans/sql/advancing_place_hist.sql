SELECT name, event, bin, bin_start, bin_end, n FROM $automatic_histograms WHERE chart = 'advancing'
