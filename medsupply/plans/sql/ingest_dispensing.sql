SELECT * FROM pca_int
