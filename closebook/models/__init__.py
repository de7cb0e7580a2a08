"""The warehouse's staging and star schema models, implemented as DataFrame transformations."""
