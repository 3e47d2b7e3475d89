"""The 53 applicant features, derived from the application table and six credit history tables."""
