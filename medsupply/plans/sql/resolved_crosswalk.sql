SELECT BNF_CODE, VMP_AMP, VMP_AMP_TYPE, release_file FROM xwalk
