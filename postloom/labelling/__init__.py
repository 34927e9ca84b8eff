"""Label posts with sentiment, emotion, topic and entity using pluggable classifiers."""
