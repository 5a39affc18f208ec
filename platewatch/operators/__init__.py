"""DataFrame transformations: cleaning, feature engineering, reports and lookups."""
