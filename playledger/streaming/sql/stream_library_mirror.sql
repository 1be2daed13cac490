-- uses: current_libraries
SELECT * FROM current_libraries
