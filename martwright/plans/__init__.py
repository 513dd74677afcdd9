"""The warehouse's business rules as lazy DataFrame transformations, shared by jobs, streams and reports."""
