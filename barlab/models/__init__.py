"""Fit, score and evaluate linear models of the next close and the next return.

The features span twelve orders of magnitude and some are nearly collinear. The normal equations used
by Spark ML square the condition number and lose precision when they are singular. This package uses
a distributed QR factorization instead (Demmel et al., "Communication-optimal parallel and
sequential QR and LU factorizations", 2012), which also needs only one pass over the data.
"""
