"""Temperature forecasting using kernel regression (Nadaraya 1964; Watson 1964).

A forecast is the weighted mean of all earlier readings. Three Gaussian kernels measure each reading's proximity to the
target in space, season and time of day. The reading's weight is either the sum or the product of these kernels.
"""
