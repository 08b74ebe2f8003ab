SELECT * EXCLUDE (after_batch) FROM $maintain_corrected_profiles WHERE after_batch = 3
