"""The trip report: trip count and mean fare per borough, and each borough's busiest zones."""
