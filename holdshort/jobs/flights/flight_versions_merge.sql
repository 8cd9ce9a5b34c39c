-- uses: log_with_delivery, flight_versions_build
SELECT * FROM flight_versions_build
