"""Prediction and segmentation models. Features are built with DataFrames; fitting uses MLlib or a closed form."""
