"""Models trained on the catalog to impute missing values and make recommendations."""
