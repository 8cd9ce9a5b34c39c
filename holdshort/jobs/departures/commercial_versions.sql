-- uses: flight_versions_build
SELECT * FROM flight_versions_build WHERE flown AND landplane AND NOT (civ_reg_gnr OR is_local) AND dep_arr = 0
