SELECT * FROM epd_h
