"""Regression, gradient descent and MLlib models for exams and maze layouts."""
