SELECT * FROM $extract_laptimes
