"""Models trained on the history: change prediction, activity segmentation, anomaly detection."""
