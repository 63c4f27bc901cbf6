-- uses: balance_preprocessing as feature_history, driver_values
SELECT * FROM driver_values
