SELECT * FROM epd_int
