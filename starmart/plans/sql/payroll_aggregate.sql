SELECT * EXCLUDE records FROM agency_title_sums
