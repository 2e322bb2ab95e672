"""DataFrame operators: cleaning, features, reports, RFM, baskets,
similarity, recommendations, models and table profiles."""
