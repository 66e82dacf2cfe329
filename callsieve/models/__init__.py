"""Model training and scoring for call records."""
