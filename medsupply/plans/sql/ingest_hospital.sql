SELECT * FROM scmd_int
