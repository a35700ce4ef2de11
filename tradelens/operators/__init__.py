"""DataFrame -> DataFrame building blocks. They know nothing about adverts or species:
column names, labels and parameters are arguments."""
