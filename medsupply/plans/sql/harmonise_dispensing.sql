SELECT * FROM pca_h
