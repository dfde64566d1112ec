SELECT * FROM scmd_h
