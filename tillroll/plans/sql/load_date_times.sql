SELECT * FROM dates_final
