"""Attribution of customers and their revenue to marketing channels."""
