"""Machine learning models. Each saves its fitted parameters to a directory and loads them for scoring."""
