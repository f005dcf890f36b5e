"""Column expressions: UTC calendar parts from epoch seconds, JSON codecs of
scoring records, and logistic scoring with frozen weights."""
