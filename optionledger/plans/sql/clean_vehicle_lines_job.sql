-- The clean vehicle lines layer of the run date.
SELECT nameplate_code, brand, platform, nameplate_display, run_date FROM clean_vehicle_lines
