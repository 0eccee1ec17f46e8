"""End-to-end jobs over named tables: staging, mining, clustering, classifying."""
