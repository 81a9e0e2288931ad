"""Models trained on sales history: demand, segmentation, propensity and recommendations."""
