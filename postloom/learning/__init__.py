"""Models trained on warehouse data: text classifiers, volume forecasting, user segmentation and theme discovery."""
