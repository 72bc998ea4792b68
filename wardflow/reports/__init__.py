"""Reports on visits, patients, inpatient stays, billing and laboratory demand."""
